SELECT unnest(names) AS header_name, generate_subscripts(names, 1)::INT AS expected_position
FROM (SELECT [
    'API Well Number', 'County', 'Company Name', 'API Hole Number', 'Sidetrack Code',
    'Completion Code', 'Well Type Code', 'Production Field', 'Well Status Code', 'Well Name', 'Town',
    'Producing Formation', 'Months in Production', 'Gas Produced, Mcf', 'Water Produced, bbl',
    'Oil Produced, bbl', 'Reporting Year', 'New Georeferenced Column'] AS names)
