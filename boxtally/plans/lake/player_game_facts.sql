with teams as (select distinct * from {{land_team_game_logs}})
select
    l.season, l.season_type, l.game_id, l.player_id, l.team_id, l.league_id, l.game_date, l.mins,
    l.pts, l.reb, l.ast,
    case when contains(l.matchup, ' vs. ') then true when contains(l.matchup, ' @ ') then false end
        as is_home,
    own.pts as team_pts, other.team_id as opponent_team_id, other.pts as opponent_pts,
    if(own.pts > 0, l.pts / own.pts, null) as pts_share,
    i.player_position, i.country, i.draft_year, i.person_id is not null as in_index
from (select distinct * from {{land_player_game_logs}}) l
left join teams own using (season, season_type, game_id, team_id)
left join lateral (
    select any_value(t.team_id) as team_id, any_value(t.pts) as pts
    from teams t
    where t.season = l.season and t.season_type = l.season_type and t.game_id = l.game_id
        and t.team_id <> l.team_id
    having count(*) = 1
) other on true
left join (select distinct * from {{land_player_index}}) i
    on i.season = l.season and i.person_id = l.player_id
