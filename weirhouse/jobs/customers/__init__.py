"""Customer master data: SCD Type 1 and Type 2 maintenance, time travel, data masking and cleansing."""
