"""The layered warehouse: staging (stg), dimensions and facts (dds), and marts (cdm)."""
