"""Reports on the catalog, couriers, customers, loyalty and sales."""
