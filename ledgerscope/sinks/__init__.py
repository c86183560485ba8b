"""Writers: per-run result folders, versioned tables and single-document pair results."""
