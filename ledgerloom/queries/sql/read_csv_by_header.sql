-- The delivered lines read by each file's own header.
WITH split AS {{ csv_fields }}, headers AS (
    SELECT file_id, [lower(trim(field, ' ')) FOR field IN fields] AS names,
        [list_position(names, wanted) FOR wanted IN [
            'step', if(list_contains(names, 'type'), 'type', 'transaction_type'), 'amount',
            'nameorig', 'oldbalanceorg', 'newbalanceorig', 'namedest', 'oldbalancedest', 'newbalancedest',
            'isfraud', 'isflaggedfraud']] AS places
    FROM split WHERE is_header
), records AS (
    SELECT file_id, [fields[place] FOR place IN places] AS fields
    FROM split JOIN headers USING (file_id)
    WHERE NOT is_header AND places[2] + places[10] IS NOT NULL
)
SELECT * EXCLUDE (file_id) FROM {{ typed_records }}
