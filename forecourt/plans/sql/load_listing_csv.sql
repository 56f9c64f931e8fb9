-- The well-formed CSV lines in the raw schema.
-- uses: csv_records
SELECT file_id,
    fields[list_position(names, 'datecrawled')] AS datecrawled,
    fields[list_position(names, 'datecreated')] AS datecreated,
    fields[list_position(names, 'lastseen')] AS lastseen,
    fields[list_position(names, 'name')] AS name,
    fields[list_position(names, 'seller')] AS seller,
    fields[list_position(names, 'offertype')] AS offertype,
    fields[list_position(names, 'price')] AS price,
    fields[list_position(names, 'abtest')] AS abtest,
    fields[list_position(names, 'vehicletype')] AS vehicletype,
    fields[list_position(names, 'yearofregistration')] AS yearofregistration,
    fields[list_position(names, 'monthofregistration')] AS monthofregistration,
    fields[list_position(names, 'gearbox')] AS gearbox,
    fields[list_position(names, 'powerps')] AS powerps,
    fields[list_position(names, 'model')] AS model,
    fields[list_position(names, 'brand')] AS brand,
    fields[list_position(names, 'kilometer')] AS kilometer,
    fields[list_position(names, 'fueltype')] AS fueltype,
    fields[list_position(names, 'notrepaireddamage')] AS notrepaireddamage,
    fields[list_position(names, 'postalcode')] AS postalcode,
    fields[list_position(names, 'lattitude')] AS lattitude,
    fields[list_position(names, 'longitude')] AS longitude
FROM csv_records
WHERE fate = 'loaded'
