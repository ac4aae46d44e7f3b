SELECT * FROM {{passenger_json_export}}
