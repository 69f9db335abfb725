-- uses: measured_plays = analysis_sheet, stacked_reports
SELECT * FROM stacked_reports
