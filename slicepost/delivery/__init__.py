"""The distribution run: outbox, sending and audit trail."""
