select
    request_id, record_no, season, season_type,
    field['GAME_ID'].whole as game_id,
    field['TEAM_ID'].whole as team_id,
    field['GAME_DATE'].day as game_date,
    field['MATCHUP'].text as matchup,
    field['WL'].text as wl,
    try_cast(field['PTS'].whole as int) as pts,
    field['FG_PCT'].number as fg_pct,
    try_cast(field['REB'].whole as int) as reb
from {{answered_records}}
where dataset = 'teamgamelogs'
