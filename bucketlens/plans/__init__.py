"""Pipeline stages shared by all jobs and reports: parsing, request selection, throughput and views."""
