"""Generic DataFrame -> DataFrame operators; they take column names and know nothing of the domain."""
