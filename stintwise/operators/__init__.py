"""Generic DataFrame operators that Spark lacks, with no basketball-specific logic."""
