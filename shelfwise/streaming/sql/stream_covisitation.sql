-- uses: training_rows = streamed_rows, covisitation
SELECT * FROM covisitation
