"""Data sources and sinks: tables, logs, mirrors and the relational database."""
