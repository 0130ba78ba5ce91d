"""Jobs: compositions of operators that read, check, write and audit layer tables."""
