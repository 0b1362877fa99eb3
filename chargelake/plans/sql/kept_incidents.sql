-- uses: rescoped_cases as kept_cases
FROM kept_cases WHERE table_name = 'eventos'
