"""Writers for tables and metric documents."""
