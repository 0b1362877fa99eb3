SELECT id AS case_id, assetid AS asset_id, id, casenumber, assetid FROM service_cases
