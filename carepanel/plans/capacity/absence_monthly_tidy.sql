-- uses: absence_returns
SELECT * EXCLUDE (vintage) FROM absence_returns
