-- The scoring projection but for its learned column.
select
    player_id,
    lag(avg(pts)) over (partition by player_id order by season_year) as previous_ppg,
    avg(pts) as actual_ppg
from {{player_lines}}
where season_type = 'Regular Season'
group by player_id, season_year
having count(pts) >= 5
qualify season_year = '2024-25' and previous_ppg is not null
