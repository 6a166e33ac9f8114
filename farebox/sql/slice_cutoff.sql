-- The ride load's watermark and the cutoff 48 hours before it.
with m as (select coalesce(max(cast(last_event_ts as timestamp)), timestamp '1900-01-01 00:00:00') as w
from etl_watermark where process_name = 'fact_taxi_rides')
select w as last_event_ts, w - interval 48 hours as cutoff_ts from m
