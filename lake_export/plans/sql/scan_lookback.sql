-- Exchange rates with a conversion day key from 20240103 to 20240112.
SELECT * FROM exchange_rates WHERE conversion_date_date BETWEEN 20240103 AND 20240112
