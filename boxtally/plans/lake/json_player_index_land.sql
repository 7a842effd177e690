select
    request_id, record_no, season,
    field['PERSON_ID'].whole as person_id,
    field['PLAYER_LAST_NAME'].text as player_last_name,
    field['JERSEY_NUMBER'].text as jersey_number,
    try_cast(field['DRAFT_YEAR'].whole as int) as draft_year,
    field['BIRTH_DATE'].date as birth_date,
    if(json_type(record, '$.BIRTHPLACE.TOWN') = 'VARCHAR', record ->> '$.BIRTHPLACE.TOWN', null)
        as birthplace,
    if(json_type(record, '$.NICKNAMES') = 'ARRAY', [
        if(json_type(name) = 'VARCHAR', name ->> '$', null)
        for name in json_extract(record, '$.NICKNAMES[*]')
    ], null) as nicknames,
    record ->> '$.SUPPLEMENTAL_STATUS' as supplemental_status
from {{answered_records}}
where dataset = 'playerindex'
