-- Distinct persons of existing households with household, building and parcel attributes.
SELECT pp.person_id, pp.household_id, pp.age, pp.worker, h.income, h.persons AS household_size, h.cars,
       b.building_type_id, b.year_built, p.zone_id, p.city_id
FROM (SELECT DISTINCT * FROM persons) pp
JOIN households h ON pp.household_id = h.household_id
LEFT JOIN buildings b ON h.building_id = b.building_id
LEFT JOIN parcels p ON b.parcel_id = p.parcel_id
