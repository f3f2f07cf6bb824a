"""DuckDB reference queries that define the expected output of the weather jobs."""

LATEST_READINGS = """
with locations as (
    select response_id, fetched_at, unnest(try(json_extract(body, '$[*]'))) as place from weather_responses
), elements as (
    select response_id, fetched_at,
           try_cast(place ->> 'latitude' as double) as latitude, try_cast(place ->> 'longitude' as double) as longitude,
           unnest(place ->> '$.hourly.time[*]') as clock,
           try_cast(unnest(place ->> '$.hourly.temperature_2m[*]') as double) as temperature
    from locations
)
select latitude, longitude, try_strptime(clock, '%Y-%m-%dT%H:%M') as reading_time, temperature, response_id, fetched_at
from elements
where strftime(reading_time, '%Y-%m-%dT%H:%M') = clock and isfinite(latitude + longitude + temperature)
qualify row_number() over (
    partition by latitude, longitude, reading_time order by fetched_at desc, response_id desc, temperature desc
) = 1
"""

_READINGS = f"readings as materialized (select * exclude (response_id, fetched_at) from ({LATEST_READINGS}))"


def _temperature_lag_sql(hours: int) -> str:
    frame_bound = f"interval {hours} hour preceding"
    return (
        f"max(temperature) over (series range between {frame_bound} and {frame_bound})"
    )


WEATHER_CITY_READINGS = f"""
with {_READINGS}
select latitude, longitude, reading_time, city, temperature
from readings left join cities on latitude between lat - 0.2 and lat + 0.2 and longitude between lon - 0.2 and lon + 0.2
"""

TEMPERATURE_LAG_FEATURES = f"""
with {_READINGS}
select *, {_temperature_lag_sql(1)} as lag_1, {_temperature_lag_sql(3)} as lag_3, {_temperature_lag_sql(24)} as lag_24,
       round(temperature - lag_1, 6) as diff_1, round(temperature - 2 * lag_1 + {_temperature_lag_sql(2)}, 6) as diff_2
from readings window series as (partition by latitude, longitude order by reading_time)
"""

TEMPERATURE_RUNNING_MEDIAN = f"""
with {_READINGS}, windows as (
    select *, row_number() over series as turn, count(*) over (partition by latitude, longitude) as size,
           median(temperature) over (series rows between 4 preceding and 4 following) as middle
    from readings window series as (partition by latitude, longitude order by reading_time)
)
select own.latitude, own.longitude, own.reading_time, own.temperature, other.middle as smoothed
from windows as own left join windows as other
    on (other.latitude, other.longitude) = (own.latitude, own.longitude)
    and other.turn = if(own.size >= 9, least(greatest(own.turn, 5), own.size - 4), null)
"""

TEMPERATURE_GAP_FILL = f"""
with {_READINGS}, hours as (
    select *, unnest(generate_series(timestamp '2024-02-01', timestamp '2024-03-31 23:00:00', interval 1 hour)) as hour
    from (select distinct latitude, longitude from readings)
)
select hours.latitude, hours.longitude, hour as reading_time,
       round(if(a.reading_time = hour, a.temperature, a.temperature + (b.temperature - a.temperature)
           * epoch(hour - a.reading_time) / epoch(b.reading_time - a.reading_time)), 9) as temperature,
       a.reading_time is not distinct from hour as observed
from hours
asof left join readings as a on a.latitude = hours.latitude and a.longitude = hours.longitude and hour >= a.reading_time
asof left join readings as b on b.latitude = hours.latitude and b.longitude = hours.longitude and hour < b.reading_time
"""
