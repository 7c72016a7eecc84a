-- uses: day_of_week_performance
SELECT position, day_of_week, campaigns FROM day_of_week_performance
