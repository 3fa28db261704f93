"""Small statistical models over the fact tables and the audit log."""
