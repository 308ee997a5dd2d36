"""Data lake ETL into the transformed zone, catalog registration and archiving."""
