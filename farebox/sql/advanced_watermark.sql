-- The control table after moving the ride load's rows to the source high water.
with t as (select cast(tpep_pickup_datetime as timestamp) as pickup_ts,
       cast(tpep_dropoff_datetime as timestamp) as dropoff_ts,
       lpad(cast(pickup_zip as varchar), 5, '0') as pickup_zipcode,
       lpad(cast(dropoff_zip as varchar), 5, '0') as dropoff_zipcode,
       cast(cast(fare_amount as varchar) as decimal(12,2)) as fare_amount,
       greatest(coalesce(cast(tpep_pickup_datetime as timestamp), timestamp '1900-01-01 00:00:00'),
                coalesce(cast(tpep_dropoff_datetime as timestamp), timestamp '1900-01-01 00:00:00')) as event_ts,
       cast(ingested_at as timestamp) as ingested_at,
       fare_amount is null as raw_fare_missing
from taxi_trips),
h as (select coalesce(max(event_ts), timestamp '1900-01-01 00:00:00') as high from t)
select process_name,
       case when process_name = 'fact_taxi_rides' then greatest(coalesce(cast(last_event_ts as timestamp), h.high), h.high)
            else cast(last_event_ts as timestamp) end as last_event_ts
from etl_watermark, h
union all
select 'fact_taxi_rides', h.high from h
where not exists (select 1 from etl_watermark where process_name = 'fact_taxi_rides')
