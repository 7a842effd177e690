with numbered as (
    select
        league_id, season_year, team_id, wl,
        row_number() over (partition by league_id, season_year, team_id order by game_date, game_id)
        - row_number() over (
            partition by league_id, season_year, team_id, wl order by game_date, game_id
        ) as island
    from {{team_lines}}
    where season_type = 'Regular Season' and wl in ('W', 'L')
),
streaks as (select *, count(*) as games from numbered group by all)
select
    league_id, season_year, team_id,
    sum(if(wl = 'W', games, 0))::bigint as wins,
    sum(if(wl = 'L', games, 0))::bigint as losses,
    wins / (wins + losses) as win_pct,
    (rank() over (partition by league_id, season_year order by win_pct desc))::int as place,
    (max(wins - losses) over (partition by league_id, season_year) - (wins - losses)) / 2
        as games_behind,
    max(if(wl = 'W', games, 0)) as longest_win_streak,
    max(if(wl = 'L', games, 0)) as longest_loss_streak
from streaks
group by league_id, season_year, team_id
