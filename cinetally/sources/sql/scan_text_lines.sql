SELECT line FROM rating_lines
