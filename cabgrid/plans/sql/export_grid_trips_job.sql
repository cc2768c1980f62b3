SELECT * REPLACE (nullif(medallion, '') AS medallion,
                  nullif(hack_license, '') AS hack_license,
                  nullif(payment_type, '') AS payment_type)
FROM $trips_in_grid
