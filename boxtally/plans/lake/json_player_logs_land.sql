select
    request_id, record_no, season, season_type,
    field['GAME_ID'].whole as game_id,
    field['PLAYER_ID'].whole as player_id,
    field['PLAYER_NAME'].text as player_name,
    field['GAME_DATE'].day as game_date,
    field['MIN'].number as "min",
    try_cast(field['PTS'].whole as int) as pts,
    if(json_type(record, '$.STARTER') = 'BOOLEAN', (record ->> '$.STARTER') = 'true', null) as starter
from {{answered_records}}
where dataset = 'playergamelogs'
