-- The exposure history of every scheme member.
SELECT *
FROM (SELECT scheme_id, unnest(members).fund_id AS fund_id FROM schemes)
JOIN fund_exposure_history USING (fund_id)
