FROM (VALUES ('NSW', 'New South Wales'), ('Vic', 'Victoria'), ('Qld', 'Queensland'), ('SA', 'South Australia'),
             ('WA', 'Western Australia'), ('Tas', 'Tasmania'), ('NT', 'Northern Territory'),
             ('ACT', 'Australian Capital Territory')) states(state, state_full_name)
