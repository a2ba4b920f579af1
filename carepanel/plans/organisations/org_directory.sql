WITH records AS (
    SELECT org_code, record_id, json_extract(CASE WHEN json_valid(body) THEN body END, '$.Organisation') AS org
    FROM org_records
    QUALIFY row_number() OVER (PARTITION BY org_code ORDER BY fetched_at DESC, record_id DESC) = 1
)
SELECT org_code, record_id, coalesce(json_type(org) = 'OBJECT', false) AS readable,
       [entry ->> 'id' FOR entry IN json_extract(org, '$.Roles.Role[*]')
        IF json_extract(entry, 'primaryRole')::TEXT = 'true'][1] AS primary_role,
       org ->> '$.GeoLoc.Location.PostCode' AS postcode,
       coalesce(list_sort(list_distinct(
           [entry ->> '$.Target.OrgId.extension' FOR entry IN json_extract(org, '$.Succs.Succ[*]')
            IF (entry ->> 'Type') = 'Successor'])), []) AS successors,
       coalesce(list_sort(list_distinct(
           [entry ->> '$.Target.OrgId.extension' FOR entry IN json_extract(org, '$.Rels.Rel[*]')
            IF (entry ->> 'Status') = 'Active'])), []) AS active_parents
FROM records
