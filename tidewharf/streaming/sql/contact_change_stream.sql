{{distinct_contact_changes}}
