"""I/O for tables, folders of raw files, and the remote weather source."""
