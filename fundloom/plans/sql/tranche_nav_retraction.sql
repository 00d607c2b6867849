-- The postings that no retraction names.
SELECT p.* EXCLUDE (unit_nav)
FROM tranche_nav_posting p
JOIN tranches USING (tranche_id)
ANTI JOIN landed_files ON kind = 'retraction' AND subject = fund_id AND business_date = nav_date
