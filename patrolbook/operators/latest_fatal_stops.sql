-- Fifty newest fatal records with place, driver and vehicle.
SELECT date_of_stop, location, sub_agency, race, gender, make, model, vehicle_year, charge
FROM cleaned WHERE fatal
ORDER BY date_of_stop DESC NULLS LAST, location ASC NULLS LAST, sub_agency ASC NULLS LAST,
         race ASC NULLS LAST, gender ASC NULLS LAST, make ASC NULLS LAST, model ASC NULLS LAST,
         vehicle_year ASC NULLS LAST, charge ASC NULLS LAST
LIMIT 50
