-- uses: measured_requests
SELECT datetime[:15] AS datetime, speed::FLOAT AS speed FROM measured_requests
