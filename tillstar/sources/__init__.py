"""Storage: the warehouse layout, spreadsheet and manifest readers, and JDBC transfer."""
