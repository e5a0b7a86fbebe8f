"""Readers and writers: parquet tables, the raw message log, snapshots, the serving database and topics."""
