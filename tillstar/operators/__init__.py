"""DataFrame -> DataFrame operators of the warehouse: quality, star schema, KPIs, audit and checks."""
