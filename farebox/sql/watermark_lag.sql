-- Each process's mark; for the ride load the source high water, pending rows and lag.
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
p as (select process_name, max(cast(last_event_ts as timestamp)) as last_event_ts,
             max(cast(updated_at as timestamp)) as written_at
      from etl_watermark group by process_name),
h as (select coalesce(max(event_ts), timestamp '1900-01-01 00:00:00') as high from t)
select p.process_name, p.last_event_ts, p.written_at,
       case when p.process_name = 'fact_taxi_rides' then h.high end as source_high_water,
       case when p.process_name = 'fact_taxi_rides'
            then (select count(*) from t where p.last_event_ts is null or t.event_ts > p.last_event_ts) end as pending_rows,
       case when p.process_name = 'fact_taxi_rides'
            then cast(floor((epoch_us(h.high) - epoch_us(p.last_event_ts)) / 1000000.0) as bigint) end as lag_seconds
from p, h
