"""Report definitions and per-recipient row-level filtering."""
