SELECT airline_id, airline_name, a.carrier, flight_id, flight_no, dest, flight_id IS NOT NULL AS matched
FROM airlines a LEFT JOIN flights f ON a.carrier IS NOT DISTINCT FROM f.carrier
