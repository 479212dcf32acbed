SELECT row_no, pickup AS pickup_datetime, passenger_count, trip_duration, copy_count FROM trips
