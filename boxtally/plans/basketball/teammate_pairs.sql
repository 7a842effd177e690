with lines as (from {{player_lines}} where isfinite(mins) and mins > 0)
select
    a.player_id as player_a,
    b.player_id as player_b,
    count(*) as games,
    count(*) filter (a.wl = 'W' and b.wl = 'W') as wins,
    count(distinct team_id) as teams,
    min(a.game_date) as first_date,
    max(a.game_date) as last_date
from lines a join lines b using (game_id, team_id)
where a.player_id < b.player_id
group by all
