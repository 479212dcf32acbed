SELECT * FROM latest_reports
