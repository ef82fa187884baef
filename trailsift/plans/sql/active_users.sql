-- uses: visits
SELECT client, first_filed AS active_on
FROM visits
QUALIFY row_number() OVER (PARTITION BY client ORDER BY first_filed) = 11
