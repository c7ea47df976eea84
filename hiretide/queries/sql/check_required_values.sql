-- uses: required_cells
SELECT * FROM required_cells WHERE null_rows > 0
