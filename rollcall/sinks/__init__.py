"""Data sinks: the raw archive, the relational tables and the document collection."""
