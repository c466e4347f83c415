-- uses: described_accidents
SELECT latitude, longitude, count(*) AS accidents
FROM described_accidents
WHERE in_country
GROUP BY ALL
HAVING count(*) >= 3
