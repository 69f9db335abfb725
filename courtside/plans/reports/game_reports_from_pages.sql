-- uses: measured_plays = measured_page_plays, stacked_reports
SELECT * FROM stacked_reports
