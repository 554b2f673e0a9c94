"""Reads and writes: dated snapshots, versioned warehouse tables, files, catalogs, JDBC."""
