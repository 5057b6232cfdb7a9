-- Coordinate pairs with both values present.
SELECT latitude, longitude FROM cleaned WHERE latitude IS NOT NULL AND longitude IS NOT NULL
