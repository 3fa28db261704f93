"""Render report rows as HTML, CSV, Excel workbooks, PDF and email messages."""
