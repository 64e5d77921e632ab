"""Tables the jobs write: versioned, append-once, warehouse, topic folder, JDBC."""
