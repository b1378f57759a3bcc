-- The stored fact in its fixed schema.
SELECT area_code, year, population, readers, loans, holdings, branches, spending FROM stored_fact
