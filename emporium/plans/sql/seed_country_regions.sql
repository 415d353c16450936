-- The lookup as published: every row unchanged.
SELECT country_code, region FROM country_regions
