"""Jobs that build the warehouse: loads, the star schema, the full refresh and exports."""
