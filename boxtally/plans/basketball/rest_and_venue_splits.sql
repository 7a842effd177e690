with lines as (
    select *, game_date - lag(game_date) over season as days
    from {{team_lines}}
    where season_type = 'Regular Season'
    window season as (partition by team_id, season_year order by game_date, game_id)
)
select
    season_year,
    case
        when matchup like '% vs. %' then 'home' when matchup like '% @ %' then 'away' else 'unknown'
    end as venue,
    case
        when days is null then 'first' when days <= 1 then '0' when days = 2 then '1'
        when days = 3 then '2' else '3+'
    end as rest,
    count(*) as games,
    count(*) filter (wl = 'W') as wins,
    wins / games as win_pct,
    avg(pts) as avg_pts
from lines
where wl in ('W', 'L')
group by 1, 2, 3
