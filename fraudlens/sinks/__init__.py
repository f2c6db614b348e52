"""Writers: count files, document collections, relational tables and message topics."""
