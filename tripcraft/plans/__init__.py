"""Jobs built from the operators: star schema, trip questions, windowed pipeline, layouts, REST."""
