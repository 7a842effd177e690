select nullif(nullif(columns(*)::varchar, 'nan'), 'None') as "\0"
from (select * replace (loaded_date::date as loaded_date) from {{box_office_mart}})
