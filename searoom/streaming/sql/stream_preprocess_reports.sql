SELECT * FROM preprocess_reports
