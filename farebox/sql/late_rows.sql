-- Rows landed after the ride load's last write with an event at or before its watermark.
with t as (select cast(tpep_pickup_datetime as timestamp) as pickup_ts,
       cast(tpep_dropoff_datetime as timestamp) as dropoff_ts,
       lpad(cast(pickup_zip as varchar), 5, '0') as pickup_zipcode,
       lpad(cast(dropoff_zip as varchar), 5, '0') as dropoff_zipcode,
       cast(cast(fare_amount as varchar) as decimal(12,2)) as fare_amount,
       greatest(coalesce(cast(tpep_pickup_datetime as timestamp), timestamp '1900-01-01 00:00:00'),
                coalesce(cast(tpep_dropoff_datetime as timestamp), timestamp '1900-01-01 00:00:00')) as event_ts,
       cast(ingested_at as timestamp) as ingested_at,
       fare_amount is null as raw_fare_missing
from taxi_trips), m as (select coalesce(max(cast(last_event_ts as timestamp)), timestamp '1900-01-01 00:00:00') as w
from etl_watermark where process_name = 'fact_taxi_rides'),
l as (select max(cast(updated_at as timestamp)) as last_load from etl_watermark where process_name = 'fact_taxi_rides')
select pickup_ts, dropoff_ts, pickup_zipcode, dropoff_zipcode, fare_amount, event_ts, ingested_at,
       case when event_ts > m.w - interval 48 hours then 'within_lookback' else 'beyond_lookback' end as late_status
from t, m, l
where (l.last_load is null or t.ingested_at > l.last_load) and t.event_ts <= m.w
