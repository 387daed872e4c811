"""End-to-end jobs built from the operators: snapshot, match loading, ingestion."""
